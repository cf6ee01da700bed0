"""Sentences that tell licences apart, as lower-case words without punctuation.

Each stands in the text or the usual file header of its licence.  A licence that was made
from another one can hold sentences of both, and is then reported under both names.
"""

#: Licence id: its sentences.
SENTENCES_OF = {
    "apache-2.0": [
        "you may obtain a copy of the license at http www apache org licenses license 2 0",
        "nothing herein shall supersede or modify the terms of any separate license agreement you may have executed with licensor",
        "this license does not grant permission to use the trade names trademarks service marks or product names of the licensor",
        "you must give any other recipients of the work or derivative works a copy of this license",
    ],
    "apache-1.1": ["nor may apache appear in their name without prior written permission of the apache software foundation"],
    "gpl-1.0": [
        "the license agreements of most software companies try to keep users at the mercy of those companies",
        "the general public license applies to the free software foundation s software and to any other program whose authors commit to using it",
    ],
    "gpl-2.0": [
        "this general public license applies to most of the free software foundation s software",
        "are not covered by this license they are outside its scope the act of running the program is not restricted",
    ],
    "gpl-3.0": [
        "the gnu general public license is intended to guarantee your freedom to share and change all versions of a program",
        "developers that use the gnu gpl protect your rights with two steps 1 assert copyright on the software",
        "this license refers to version 3 of the gnu general public license",
        "the gnu general public license does not permit incorporating your program into proprietary programs",
    ],
    "agpl-3.0": [
        "our general public licenses are intended to guarantee your freedom to share and change all versions of a program",
        "developers that use our general public licenses protect your rights with two steps 1 assert copyright on the software",
        "this license refers to version 3 of the gnu affero general public license",
    ],
    "lgpl-2.0": [
        "may be distributed under the terms of this library general public license",
        "the reason we have a separate public license for some libraries is that they blur the distinction",
    ],
    "lgpl-2.1": [
        "may be distributed under the terms of this lesser general public license",
        "the lesser general public license permits more lax criteria for linking other code with the library",
        "we call this license the lesser general public license because it does less to protect the user s freedom",
    ],
    "lgpl-3.0": [
        "you may convey a covered work under sections 3 and 4 of this license without being bound by section 3 of the gnu gpl",
        "this license refers to version 3 of the gnu lesser general public license",
    ],
    "gfdl-1.1": ["modify this document under the terms of the gnu free documentation license version 1 1"],
    "gfdl-1.2": ["modify this document under the terms of the gnu free documentation license version 1 2"],
    "gfdl-1.3": ["modify this document under the terms of the gnu free documentation license version 1 3"],
    "classpath-exception": ["the copyright holders of this library give you permission to link this library with independent modules to produce an executable"],
    "gcc-exception": ["exception is an additional permission under section 7 of the gnu general public license version 3"],
    "autoconf-exception": ["as a special exception to the gnu general public license if you distribute this file as part of a program that contains a configuration script generated by autoconf"],
    "llvm-exception": ["if as a result of your compiling your source code portions of this software are embedded into an object form of such source code"],
    "mit": ["the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software"],
    "x11": ["the name of the x consortium shall not be used in advertising or otherwise to promote the sale use or other dealings in this software"],
    "json": ["the software shall be used for good not evil"],
    "hpnd": ["modify and distribute this software and its documentation for any purpose and without fee is hereby granted"],
    "ntp": ["modify and distribute this software and its documentation for any purpose with or without fee is hereby granted"],
    "w3c": ["distribute this software and its documentation with or without modification for any purpose and without fee or royalty is hereby granted"],
    "upl-1.0": ["permission is hereby granted to any person obtaining a copy of this software associated documentation and or data"],
    "unicode-dfs-2016": ["permission is hereby granted free of charge to any person obtaining a copy of the unicode data files"],
    "bsl-1.0": ["the copyright notices in the software and this entire statement including the above license grant"],
    "zlib": [
        "the origin of this software must not be misrepresented you must not claim that you wrote the original software",
        "this software is provided as is without any express or implied warranty in no event will the authors be held liable",
    ],
    "libpng-2.0": ["png reference library license version 2"],
    "ijg": ["this software is based in part on the work of the independent jpeg group"],
    "ftl": ["the freetype project license"],
    "icu": ["icu license icu 1 8 1 and later"],
    "info-zip": ["redistributions of source code must retain the above copyright notice definition disclaimer and this list of conditions"],
    "ncsa": ["redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimers"],
    "bsd-3-clause-clear": ["no express or implied licenses to any party s patent rights are granted by this license"],
    "bsd-3-clause-no-nuclear": ["this software is not designed licensed or intended for use in the design construction operation or maintenance of any nuclear facility"],
    "bsd-2-clause-patent": ["each copyright holder and contributor hereby grants to those receiving rights under this license"],
    "bsd-2-clause-views": ["the views and conclusions contained in the software and documentation are those of the authors"],
    "openssl": [
        "this product includes software developed by the openssl project",
        "redistributions of any form whatsoever must retain the following acknowledgment this product includes software developed by the openssl project",
    ],
    "xfree86-1.1": ["this product includes software developed by the xfree86 project"],
    "sleepycat": ["information on how to obtain complete source code for the db software and any accompanying software that uses the db software"],
    "tcl": ["this software is copyrighted by the regents of the university of california sun microsystems inc scriptics corporation"],
    "beerware": ["the beer ware license revision 42"],
    "blueoak-1.0.0": ["this license gives everyone as much permission to work with this software as possible"],
    "unlicense": [
        "anyone is free to copy modify publish use compile sell or distribute this software",
        "the author or authors of this software dedicate any and all copyright interest in the software to the public domain",
    ],
    "wtfpl": ["copies of this license document and changing it is allowed as long as the name is changed"],
    "mpl-1.0": ["the contents of this file are subject to the mozilla public license version 1 0"],
    "mpl-1.1": ["the contents of this file are subject to the mozilla public license version 1 1"],
    "mpl-2.0": [
        "this source code form is subject to the terms of the mozilla public license v 2 0",
        "this source code form is incompatible with secondary licenses as defined by the mozilla public license v 2 0",
    ],
    "npl-1.1": ["the contents of this file are subject to the netscape public license version 1 1"],
    "spl-1.0": ["the contents of this file are subject to the sun public license version 1 0"],
    "cpal-1.0": ["the contents of this file are subject to the common public attribution license version 1 0"],
    "cddl-1.0": ["the contents of this file are subject to the terms of the common development and distribution license"],
    "apsl-2.0": ["are subject to the apple public source license version 2 0"],
    "epl-1.0": ["made available under the terms of the eclipse public license v1 0"],
    "epl-2.0": ["made available under the terms of the eclipse public license v2 0"],
    "cpl-1.0": ["the accompanying program is provided under the terms of this common public license"],
    "ipl-1.0": ["the accompanying program is provided under the terms of this ibm public license"],
    "lpl-1.02": ["the accompanying program is provided under the terms of this lucent public license"],
    "eupl-1.0": ["licensed under the eupl v 1 0"],
    "eupl-1.1": ["licensed under the eupl v 1 1"],
    "cecill": ["this software is governed by the cecill license under french law"],
    "cecill-b": ["this software is governed by the cecill b license under french law"],
    "cecill-c": ["this software is governed by the cecill c license under french law"],
    "artistic-2.0": ["this license establishes the terms under which a given free software package may be copied modified distributed and or redistributed"],
    "clartistic": ["the clarified artistic license"],
    "ruby": ["you may make and give away verbatim copies of the source form of the software without restriction"],
    "vim": ["there are no restrictions on distributing unmodified copies of vim except that they must include this license text"],
    "lppl-1.3": ["modified under the conditions of the latex project public license either version 1 3"],
    "qpl-1.0": ["you may distribute machine executable forms of the software or machine executable forms of modified versions of the software"],
    "python-2.0": [
        "this license agreement is between the python software foundation",
        "psf is making python available to licensee on an as is basis",
    ],
    "cnri-python": ["this license agreement is between the corporation for national research initiatives"],
    "php-3.01": ["products derived from this software may not be called php nor may php appear in their name"],
    "afl-2.1": ["licensed under the academic free license version 2 1"],
    "afl-3.0": ["licensed under the academic free license version 3 0"],
    "osl-2.1": ["licensed under the open software license version 2 1"],
    "osl-3.0": ["licensed under the open software license version 3 0"],
    "nposl-3.0": ["licensed under the non profit open software license version 3 0"],
    "ecl-2.0": ["licensed under the educational community license version 2 0"],
    "efl-2.0": ["eiffel forum license version 2"],
    "zpl-2.0": ["zope public license zpl version 2 0"],
    "zpl-2.1": ["zope public license zpl version 2 1"],
    "oldap-2.8": ["the openldap public license version 2 8"],
    "sgi-b-2.0": ["sgi free software license b version 2 0"],
    "watcom-1.0": ["sybase open watcom public license version 1 0"],
    "rpl-1.5": ["reciprocal public license version 1 5"],
    "nasa-1.3": ["defines the rights of use reproduction distribution modification and redistribution of certain computer software originally released by the united states government"],
    "ms-pl": ["microsoft public license"],
    "ms-rl": [
        "microsoft reciprocal license",
        "you must provide recipients the source code to that file along with a copy of this license",
    ],
    "mulanpsl-2.0": ["is licensed under mulan psl v2"],
    "sspl-1.0": [
        "server side public license",
        "you must make the service source code available via network download to everyone at no charge under the terms of this license",
    ],
    "busl-1.1": ["redistribute and make non production use of the licensed work"],
    "elastic-2.0": ["you may not provide the software to third parties as a hosted or managed service"],
    "commons-clause": ["the license does not grant to you the right to sell the software"],
    "polyform-noncommercial-1.0.0": ["polyform noncommercial license 1 0 0"],
    "llama-2": ["llama 2 community license"],
    "llama-3": ["llama 3 community license"],
    "bigscience-rail": ["bigscience rail license"],
    "ofl-1.1": [
        "the ofl allows the licensed fonts to be used studied modified and redistributed freely as long as they are not sold by themselves",
        "this font software is licensed under the sil open font license version 1 1",
    ],
    "odc-by-1.0": ["open data commons attribution license"],
    "pddl-1.0": ["public domain dedication and license"],
    "cdla-permissive-1.0": ["community data license agreement permissive version 1 0"],
    "cdla-permissive-2.0": ["community data license agreement permissive version 2 0"],
    "cdla-sharing-1.0": ["community data license agreement sharing version 1 0"],
    "ogl-uk-1.0": ["contains public sector information licensed under the open government licence v1 0"],
    "ogl-uk-2.0": ["contains public sector information licensed under the open government licence v2 0"],
    "ogl-uk-3.0": ["contains public sector information licensed under the open government licence v3 0"],
    "etalab": ["licence ouverte open licence"],
    "cc0-1.0": [
        "dedicated the work to the public domain by waiving all of his or her rights to the work worldwide under copyright law",
        "creative commons is not a party to this document and has no duty or obligation with respect to this cc0",
    ],
    "cc-by-2.0": ["creative commons attribution 2 0", "creativecommons org licenses by 2 0"],
    "cc-by-2.5": ["creative commons attribution 2 5", "creativecommons org licenses by 2 5"],
    "cc-by-3.0": ["creativecommons org licenses by 3 0"],
    "cc-by-4.0": ["creativecommons org licenses by 4 0", "this creative commons attribution 4 0 international public license"],
    "cc-by-sa-2.0": ["creativecommons org licenses by sa 2 0"],
    "cc-by-sa-2.5": ["creativecommons org licenses by sa 2 5"],
    "cc-by-sa-3.0": ["creativecommons org licenses by sa 3 0"],
    "cc-by-sa-4.0": ["creativecommons org licenses by sa 4 0", "this creative commons attribution sharealike 4 0 international public license"],
    "cc-by-nc-3.0": ["creativecommons org licenses by nc 3 0"],
    "cc-by-nc-4.0": ["creativecommons org licenses by nc 4 0", "this creative commons attribution noncommercial 4 0 international public license"],
    "cc-by-nd-3.0": ["creativecommons org licenses by nd 3 0"],
    "cc-by-nd-4.0": ["creativecommons org licenses by nd 4 0", "this creative commons attribution noderivatives 4 0 international public license"],
    "cc-by-nc-sa-3.0": ["creativecommons org licenses by nc sa 3 0"],
    "cc-by-nc-sa-4.0": ["creativecommons org licenses by nc sa 4 0"],
    "cc-by-nc-nd-3.0": ["creativecommons org licenses by nc nd 3 0"],
    "cc-by-nc-nd-4.0": ["creativecommons org licenses by nc nd 4 0"],
}
